"""Expected results of the jobs, computed row by row in plain Python.

Each method restates one job's rules directly over the Parquet tables (read
with pyarrow) and returns ``(rows, key_len)``: rows in the job's column order
and how many leading columns identify a row.
"""

from __future__ import annotations

import bisect
import collections
import json
import math
import statistics
from datetime import datetime, timedelta, timezone
from functools import cached_property

import pyarrow.parquet as pq

import brute as B
from strata.sources.feeds import next_page

UTC = timezone.utc
KNOWN = {"water_standpipe", "piezometer", "settlement_marker", "extensometer", "strain_gauge"}


def _pair(k):
    return (k[0], k[1])


class Expected:
    def __init__(self, root: str):
        self.root = root

    def table(self, name):
        return pq.read_table(f"{self.root}/{name}.parquet").to_pylist()

    @cached_property
    def log(self):
        return self.table("monitoring_log")

    @cached_property
    def clean(self):
        return B.clean_rows(self.log)

    @cached_property
    def dist(self):
        return B.distinct_rows(self.clean)

    @cached_property
    def timed_d(self):
        return B.timed(self.dist.keys())

    @cached_property
    def limits(self):
        return self.table("trigger_limits")

    @cached_property
    def arrival(self):
        return sorted(self.clean, key=lambda r: (r[3], r[0], r[1], r[2]))

    # Parsing and cleaning ---------------------------------------------------

    def clean_readings(self):
        return [(r[0], r[1], r[2], r[3], *r[4:]) for r in self.clean], 3

    def parse_envelopes(self):
        out = []
        for r in self.log:
            reason, doc = B.parse(r["value"])
            if reason:
                out.append((r["partition"], r["offset"], False, None, None, None, None))
                continue
            ins = doc.get("instruments")
            ins = ins if isinstance(ins, int) and not isinstance(ins, bool) and -2**31 <= ins < 2**31 else None

            def txt(x):
                if isinstance(x, str):
                    return x
                return str(x) if isinstance(x, int) and not isinstance(x, bool) else None
            items = doc.get("items")
            out.append((r["partition"], r["offset"], True, ins, txt(doc.get("units")), txt(doc.get("timezone")),
                        len(items) if isinstance(items, list) else None))
        return out, 2

    def flatten_items(self):
        out = []
        for r in self.log:
            reason, doc = B.parse(r["value"])
            if not reason:
                out.extend((r["partition"], r["offset"], pos, *v) for pos, v in B.flatten(doc))
        return out, 3

    def dropped_item_audit(self):
        out = []
        for r in self.log:
            reason, doc = B.parse(r["value"])
            if reason:
                continue
            for pos, v in B.flatten(doc):
                d = B.drop_reason(v)
                if d:
                    out.append((r["partition"], r["offset"], pos, d, *v))
        return out, 3

    def parse_failure_quarantine(self):
        out = []
        for r in self.log:
            reason, _ = B.parse(r["value"])
            if reason:
                raw = None if r["value"] is None else bytes(r["value"]).decode("utf-8", "replace")
                out.append((r["partition"], r["offset"], r["timestamp"], reason, raw))
        return out, 2

    def distinct_clean_readings(self):
        return [(*k, c, f) for k, (c, f) in self.dist.items()], 7

    def envelope_count_mismatch(self):
        out = []
        for r in self.log:
            reason, doc = B.parse(r["value"])
            if reason:
                continue
            ins = doc.get("instruments")
            if isinstance(ins, bool) or not isinstance(ins, int) or not -2**31 <= ins < 2**31:
                continue
            items = doc.get("items")
            n = len(items) if isinstance(items, list) else 0
            if ins != n:
                u, tz = doc.get("units"), doc.get("timezone")
                out.append((r["partition"], r["offset"], ins, n, ins - n, u if isinstance(u, str) else None,
                            tz if isinstance(tz, str) else None))
        return out, 2

    def unknown_field_report(self):
        items, msgs = collections.Counter(), collections.defaultdict(set)
        for r in self.log:
            reason, doc = B.parse(r["value"])
            if reason:
                continue
            for it in doc.get("items") or []:
                if isinstance(it, dict):
                    for f in set(it):
                        if f not in B.ITEM_FIELDS:
                            items[f] += 1
                            msgs[f].add((r["partition"], r["offset"]))
        return [(f, n, len(msgs[f])) for f, n in items.items()], 1

    def ingest_volume_hourly(self):
        g = collections.defaultdict(lambda: [0, 0, 0, 0])
        for r in self.log:
            key = (r["timestamp"].replace(minute=0, second=0, microsecond=0), r["partition"])
            reason, doc = B.parse(r["value"])
            a = g[key]
            a[0] += 1
            a[1] += len(r["value"]) if r["value"] is not None else 0
            if not reason:
                a[2] += 1
                a[3] += sum(1 for _, v in B.flatten(doc) if B.drop_reason(v) is None)
        return [(*k, *v) for k, v in g.items()], 2

    def duplicate_message_report(self):
        g = collections.defaultdict(list)
        for r in self.log:
            if r["value"] is not None:
                g[bytes(r["value"])].append(r)
        out = []
        for v, rs in g.items():
            if len(rs) >= 2:
                f = min(rs, key=lambda x: (x["timestamp"], x["partition"], x["offset"]))
                pos = tuple(f"{x['partition']}:{x['offset']}" for x in sorted(rs, key=lambda x: (x["partition"], x["offset"])))
                out.append((f["partition"], f["offset"], len(rs), pos, len(v)))
        return out, 2

    # Reports on clean readings ----------------------------------------------

    def unknown_instrument_report(self):
        g = collections.defaultdict(list)
        for r in self.clean:
            if r[5] not in KNOWN:
                g[r[5]].append(r)
        return [(i, len(v), len({x[4] for x in v}), min(x[3] for x in v), max(x[3] for x in v))
                for i, v in g.items()], 1

    def unparseable_timestamp_report(self):
        g = collections.defaultdict(list)
        for r in self.clean:
            if not B.ISO.match(r[10]):
                g[(r[5], "".join("9" if ch in "0123456789" else ch for ch in r[10]))].append(r)
        return [(*k, len(v), len({x[4] for x in v}), min(x[10] for x in v)) for k, v in g.items()], 2

    def top_boreholes_by_volume(self):
        c = collections.Counter(r[4] for r in self.clean)
        total = len(self.clean)
        out = []
        for bh, n in c.items():
            rank = 1 + sum(1 for m in c.values() if m > n)
            if rank <= 10:
                out.append((rank, bh, n, n / total))
        return out, 2

    def _register(self):
        g = collections.defaultdict(list)
        for r in self.clean:
            g[r[4]].append(r)
        out = {}
        for bh, v in g.items():
            pc = collections.Counter((x[7], x[8]) for x in v)
            best = max(pc.values())
            pos = min(p for p, c in pc.items() if c == best)
            sc = collections.Counter(x[6] for x in v)
            bs = max(sc.values())
            out[bh] = (pos[0], pos[1], min(s for s, c in sc.items() if c == bs),
                       tuple(sorted({x[5] for x in v})), len(v))
        return out

    def borehole_locations(self):
        return [(bh, *v) for bh, v in self._register().items()], 1

    def neighbor_boreholes(self):
        reg = self._register()
        out = []
        for a, va in reg.items():
            for b, vb in reg.items():
                d2 = (va[0] - vb[0]) ** 2 + (va[1] - vb[1]) ** 2
                if a != b and d2 <= 100 * 100:
                    out.append((a, b, math.sqrt(d2)))
        return out, 2

    def borehole_site_components(self):
        reg = self._register()
        parent = {b: b for b in reg}

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x
        for a, va in reg.items():
            for b, vb in reg.items():
                if (va[0] - vb[0]) ** 2 + (va[1] - vb[1]) ** 2 <= 250 * 250:
                    ra, rb = find(a), find(b)
                    if ra != rb:
                        parent[max(ra, rb)] = min(ra, rb)
        comp = collections.defaultdict(list)
        for b in reg:
            comp[find(b)].append(b)
        return [(b, min(m), len(m)) for m in comp.values() for b in m], 1

    def borehole_coordinate_conflicts(self):
        g = collections.defaultdict(list)
        for r in self.clean:
            g[r[4]].append(r)
        out = []
        for bh, v in g.items():
            pos, sls = len({(x[7], x[8]) for x in v}), len({x[6] for x in v})
            if pos > 1 or sls > 1:
                out.append((bh, pos, sls, min(x[7] for x in v), max(x[7] for x in v), min(x[8] for x in v),
                            max(x[8] for x in v), min(x[6] for x in v), max(x[6] for x in v)))
        return out, 1

    def mixed_instrument_boreholes(self):
        g = collections.defaultdict(list)
        for r in self.clean:
            g[r[4]].append(r)
        out = []
        for bh, v in g.items():
            ins = sorted({x[5] for x in v})
            if len(ins) >= 2:
                first = min(v, key=lambda x: (x[3], x[0], x[1], x[2]))
                out.append((bh, tuple(ins), len(v), first[5]))
        return out, 1

    def late_arrival_report(self):
        g = collections.defaultdict(list)
        for r in self.clean:
            t = B.parse_t(r[10])
            if t is not None:
                g[(r[5], r[3].date())].append((r[3] - t).total_seconds())
        return [(*k, len(v), sum(1 for x in v if x > 3600), sum(1 for x in v if x < 0), max(v))
                for k, v in g.items()], 2

    def hourly_reading_stats(self):
        g = collections.defaultdict(list)
        for k, t in self.timed_d:
            g[(k[0], k[1], t.replace(minute=0, second=0, microsecond=0))].append(k[5])
        out = []
        for key, v in g.items():
            n, m = len(v), sum(v) / len(v)
            if n < 2:
                sd = None
            elif all(math.isfinite(x) for x in v):
                sd = math.sqrt(sum((x - m) ** 2 for x in v) / (n - 1))
            else:
                sd = float("nan")
            out.append((*key, n, m, min(v), max(v), sd))
        return out, 3

    def daily_instrument_summary(self):
        g = collections.defaultdict(list)
        for k, t in self.timed_d:
            g[(k[1], t.date())].append(k)
        return [(i, d, len(v), len({x[0] for x in v}), min(x[5] for x in v), max(x[5] for x in v),
                 sum(x[5] for x in v) / len(v)) for (i, d), v in g.items()], 2

    def close_interval_mean(self):
        g = collections.defaultdict(list)
        for k, t in self.timed_d:
            start = datetime.fromtimestamp(int(t.timestamp() // 10 * 10), UTC)
            g[(k[0], k[1], start)].append((k, t))
        return [_window_row(key, v) for key, v in g.items()], 3

    def close_reading_sessions(self):
        g = collections.defaultdict(list)
        for k, t in self.timed_d:
            g[_pair(k)].append((t, k))
        out = []
        for p, v in g.items():
            v.sort(key=lambda x: x[0])
            sessions, cur = [], [v[0]]
            for x in v[1:]:
                if (x[0] - cur[-1][0]).total_seconds() <= 10:
                    cur.append(x)
                else:
                    sessions.append(cur)
                    cur = [x]
            sessions.append(cur)
            for s in sessions:
                n = len(s)
                out.append((*p, s[0][0], s[-1][0] + timedelta(seconds=10), n,
                            *[sum(x[1][i] for x in s) / n for i in (2, 3, 4, 5)]))
        return out, 3

    def sliding_hour_mean(self):
        g = collections.defaultdict(list)
        for k, t in self.timed_d:
            e = t.timestamp()
            s0 = math.floor(e / 900) * 900
            for j in range(4):
                s = s0 - j * 900
                if s <= e < s + 3600:
                    g[(k[0], k[1], datetime.fromtimestamp(s, UTC))].append(k[5])
        return [(*key, key[2] + timedelta(hours=1), len(v), sum(v) / len(v), min(v), max(v))
                for key, v in g.items()], 3

    def stale_boreholes(self):
        now = max(r["timestamp"] for r in self.log)
        g = collections.defaultdict(list)
        for k, t in self.timed_d:
            g[_pair(k)].append(t)
        out = []
        for p, v in g.items():
            hours = (now - max(v)).total_seconds() / 3600
            if hours > 24:
                out.append((*p, max(v), hours, len(v)))
        return out, 2

    # Time series ---------------------------------------------------------------

    def borehole_latest_reading(self):
        g = {}
        for k, t in self.timed_d:
            cand = (t, k[5], k[2], k[3], k[4], k[6])
            if _pair(k) not in g or cand > g[_pair(k)]:
                g[_pair(k)] = cand
        return [(*p, c[2], c[3], c[4], c[1], c[5], c[0]) for p, c in g.items()], 2

    def reading_gaps(self):
        g = collections.defaultdict(set)
        for k, t in self.timed_d:
            g[_pair(k)].add(t)
        out = []
        for p, v in g.items():
            v = sorted(v)
            for a, b in zip(v, v[1:]):
                hours = (b - a).total_seconds() / 3600
                if hours > 6:
                    out.append((*p, a, b, hours))
        return out, 3

    def reading_rate_of_change(self):
        g = collections.defaultdict(set)
        for k, t in self.timed_d:
            g[_pair(k)].add((t, k[5]))
        out = []
        for p, v in g.items():
            v = sorted(v)
            for (t0, r0), (t1, r1) in zip(v, v[1:]):
                hours = (t1 - t0).total_seconds() / 3600
                out.append((*p, t1, r1, t0, r0, r1 - r0, hours, None if hours == 0 else (r1 - r0) / hours * 24))
        return out, 4

    def baseline_deviation(self):
        g = collections.defaultdict(set)
        for k, t in self.timed_d:
            g[_pair(k)].add((t, k[5]))
        out = []
        for p, v in g.items():
            b = min(v)
            out.extend((*p, t, r, b[0], b[1], r - b[1]) for t, r in v)
        return out, 4

    def hourly_resample_interpolated(self):
        g = collections.defaultdict(lambda: collections.defaultdict(list))
        for k, t in self.timed_d:
            if math.isfinite(k[5]):
                g[_pair(k)][t].append(k[5])
        out = []
        for p, pts in g.items():
            ts = sorted(pts)
            vals = {t: sum(pts[t]) / len(pts[t]) for t in ts}
            h = ts[0].replace(minute=0, second=0, microsecond=0)
            if h < ts[0]:
                h += timedelta(hours=1)
            while h <= ts[-1]:
                if h in vals:
                    out.append((*p, h, vals[h]))
                else:
                    i = bisect.bisect_left(ts, h)
                    a, b = ts[i - 1], ts[i]
                    frac = (h - a).total_seconds() / (b - a).total_seconds()
                    out.append((*p, h, vals[a] + (vals[b] - vals[a]) * frac))
                h += timedelta(hours=1)
        return out, 3

    def _fits(self):
        epoch = datetime(2025, 3, 1, tzinfo=UTC)
        g = collections.defaultdict(list)
        for k, t in self.timed_d:
            if math.isfinite(k[5]):
                g[_pair(k)].append(((t - epoch).total_seconds() / 86400, k[5]))
        out = {}
        for p, v in g.items():
            n = len(v)
            xs, ys = [a for a, _ in v], [b for _, b in v]
            if n < 3 or len(set(xs)) < 2:
                continue
            mx, my = sum(xs) / n, sum(ys) / n
            sxx = sum((x - mx) ** 2 for x in xs)
            sxy = sum((x - mx) * (y - my) for x, y in v)
            syy = sum((y - my) ** 2 for y in ys)
            slope = sxy / sxx
            out[p] = (n, slope, my - slope * mx, None if len(set(ys)) == 1 else sxy * sxy / (sxx * syy))
        return out

    def borehole_trend_fit(self):
        return [(*p, *f) for p, f in self._fits().items()], 2

    def time_to_limit_forecast(self):
        epoch = datetime(2025, 3, 1, tzinfo=UTC)
        latest = {(r[0], r[1]): r[7] for r in self.borehole_latest_reading()[0]}
        out = []
        for p, (n, slope, icpt, _) in self._fits().items():
            last_x = (latest[p] - epoch).total_seconds() / 86400
            for lim in self.limits:
                if lim["level"] != "alarm" or not _applies(lim, p):
                    continue
                for side, bound, ok in (("high", lim["upper_limit"], slope > 0), ("low", lim["lower_limit"], slope < 0)):
                    if ok and bound is not None:
                        x = (bound - icpt) / slope
                        if x > last_x:
                            out.append((*p, lim["limit_id"], side, x, x - last_x))
        return out, 4

    def zscore_anomalies(self):
        g = collections.defaultdict(list)
        for k in self.dist:
            if math.isfinite(k[5]):
                g[_pair(k)].append(k)
        out = []
        for v in g.values():
            n = len(v)
            if n < 3:
                continue
            m = sum(x[5] for x in v) / n
            sd = math.sqrt(sum((x[5] - m) ** 2 for x in v) / (n - 1))
            if sd == 0:
                continue
            out.extend((*x, m, sd, (x[5] - m) / sd) for x in v if abs(x[5] - m) > 4 * sd)
        return out, 7

    def sensor_drift_changepoints(self):
        daily = collections.defaultdict(lambda: collections.defaultdict(list))
        for k, t in self.timed_d:
            if math.isfinite(k[5]):
                daily[_pair(k)][t.date()].append(k[5])
        out = []
        for p, days in daily.items():
            rows = [(d, len(v), sum(v) / len(v), v) for d, v in sorted(days.items())]
            for i, (d, n, mean, _) in enumerate(rows):
                values = [x for r in rows[max(0, i - 7):i] for x in r[3]]
                if len(values) < 3:
                    continue
                base = sum(values) / len(values)
                sd = math.sqrt(sum((x - base) ** 2 for x in values) / len(values))
                shift = mean - base
                score = shift / sd if sd > 0 else None
                if (score is not None and abs(score) > 4) or (score is None and shift != 0):
                    out.append((*p, d, n, mean, base, sd, shift, score))
        return out, 3

    def limit_breach_alerts(self):
        out = []
        for k in self.dist:
            for lim in self.limits:
                s = _side(lim, k[5]) if _applies(lim, k) else None
                if s:
                    out.append((*k, lim["limit_id"], lim["level"], s, lim["lower_limit"], lim["upper_limit"]))
        return out, 8

    def breach_episodes(self):
        g = collections.defaultdict(list)
        for k, t in self.timed_d:
            for lim in self.limits:
                if _applies(lim, k):
                    g[(k[0], k[1], lim["limit_id"])].append((t, k[5], lim))
        out = []
        for key, v in g.items():
            v.sort(key=lambda x: (x[0], x[1]))
            cur = None
            for t, r, lim in v:
                if _side(lim, r):
                    lo = lim["lower_limit"] - r if lim["lower_limit"] is not None else -math.inf
                    hi = r - lim["upper_limit"] if lim["upper_limit"] is not None else -math.inf
                    ex = max(lo, hi)
                    if cur is None:
                        cur = [lim["level"], t, t, 1, ex]
                    else:
                        cur[2], cur[3], cur[4] = t, cur[3] + 1, max(cur[4], ex)
                elif cur:
                    out.append((*key, *cur))
                    cur = None
            if cur:
                out.append((*key, *cur))
        return [(r[0], r[1], r[2], r[4], r[3], *r[5:]) for r in out], 4

    # Neighbours and boards -----------------------------------------------------

    @cached_property
    def near(self):
        near = collections.defaultdict(dict)
        for a, b, d in self.neighbor_boreholes()[0]:
            near[a][b] = d
        return near

    def settlement_groundwater_asof(self):
        water, out = collections.defaultdict(list), []
        for k, t in self.timed_d:
            if k[1] == "water_standpipe":
                water[k[0]].append((t, k[5]))
        for bh, t, reading in {(k[0], t, k[5]) for k, t in self.timed_d if k[1] == "settlement_marker"}:
            found = [(-u.timestamp(), d, b, -r, u) for b, d in {**self.near[bh], bh: 0.0}.items()
                     for u, r in water[b] if u <= t <= u + timedelta(hours=24)]
            best = min(found, default=None)
            out.append((bh, t, reading, *((best[2], best[4], -best[3], best[1]) if best else (None,) * 4)))
        return out, 3

    def corroborated_alarms(self):
        carries = {r[0]: r[4] for r in self.borehole_locations()[0]}
        episodes = self.breach_episodes()[0]
        spans = collections.defaultdict(list)
        for bh, inst, _, start, level, end, *_ in episodes:
            spans[bh, inst, level].append((start, end))
        out, hour = [], timedelta(hours=1)
        for bh, inst, limit, start, level, end, *_ in episodes:
            near = [b for b in self.near[bh] if inst in carries[b]]
            n = sum(any(s <= end + hour and e >= start - hour for s, e in spans[b, inst, level]) for b in near)
            out.append((bh, inst, limit, start, level, end, len(near), n, n > 0))
        return out, 4

    def neighbor_series_correlation(self):
        daily = collections.defaultdict(lambda: collections.defaultdict(list))
        for k, t in self.timed_d:
            if math.isfinite(k[5]):
                daily[_pair(k)][t.date()].append(k[5])
        means = {p: {d: sum(v) / len(v) for d, v in days.items()} for p, days in daily.items()}
        out = []
        for (a, inst), mine in means.items():
            for b, dist in self.near[a].items():
                other = means.get((b, inst), {})
                days = sorted(mine.keys() & other.keys())
                if a < b and len(days) >= 10:
                    x, y = [mine[d] for d in days], [other[d] for d in days]
                    flat = min(max(x) - min(x), max(y) - min(y)) <= 1e-9
                    out.append((a, b, inst, dist, len(days), None if flat else statistics.correlation(x, y)))
        return out, 3

    def borehole_alert_state(self):
        now, series, groups = max(r["timestamp"] for r in self.log), collections.defaultdict(list), {}
        for k, t in self.timed_d:
            series[_pair(k)].append((t, k[5]))
        for r in self.breach_episodes()[0]:
            groups.setdefault(r[:3], []).append(r)
        out = []
        for (bh, inst, limit), episodes in groups.items():
            lim = next(x for x in self.limits if x["limit_id"] == limit)
            rows = sorted(series[bh, inst])
            last = max(i for i, (_, r) in enumerate(rows) if _side(lim, r))
            cleared = rows[last + 1][0] if last + 1 < len(rows) else None
            e = max(episodes, key=lambda r: (r[3], r[5]))
            out.append((bh, inst, limit, lim["level"], "cleared" if cleared else "active", e[3], cleared,
                        (now - (cleared or e[3])).total_seconds() / 3600, len(episodes), e[7]))
        return out, 3

    def weekly_monitoring_report(self):
        weeks, series = collections.defaultdict(list), collections.defaultdict(list)
        for k, t in self.timed_d:
            if math.isfinite(k[5]):
                weeks[k[0], k[1], t.date() - timedelta(days=t.weekday())].append((t, k[5]))
                series[_pair(k)].append((t, k[5]))
        out, before = [], {}
        for (bh, inst, week), rows in sorted(weeks.items()):
            values, closing = [r for _, r in rows], max(rows)[1]
            levels = [x["level"] for x in self.limits if _applies(x, (bh, inst)) and any(_side(x, v) for v in values)]
            worst = next((x for x in ("alarm", "alert", "review") if x in levels), None)
            earlier = before.get((bh, inst))
            out.append((bh, inst, week, len(rows), min(values), max(values), closing,
                        None if earlier is None else closing - earlier, closing - min(series[bh, inst])[1], worst))
            before[bh, inst] = closing
        return out, 3

    # Folds ---------------------------------------------------------------------

    def borehole_fold(self):
        g = collections.defaultdict(list)
        for r in self.arrival:
            g[r[4]].append(r[4:11])
        return [B.fold(v) for v in g.values()], 1

    def borehole_instrument_fold(self):
        g = collections.defaultdict(list)
        for r in self.arrival:
            g[(r[4], r[5])].append(r[4:11])
        return [B.fold(v) for v in g.values()], 2

    def micro_batch_changelog(self):
        g = collections.defaultdict(lambda: collections.defaultdict(list))
        for r in self.arrival:
            g[r[4]][r[3].date()].append(r[4:11])
        out = []
        for days in g.values():
            state = None
            for d in sorted(days):
                b = B.fold(days[d])
                state = b if state is None else B.fold([state, b])
                out.append((d, *state))
        return out, 2

    def running_borehole_state(self):
        last = {}
        for r in self.micro_batch_changelog()[0]:
            if r[1] not in last or r[0] > last[r[1]][0]:
                last[r[1]] = r
        return [r[1:] for r in last.values()], 1

    def instrument_topic_routing(self):
        return [(f[1], *f) for f in self.borehole_fold()[0]], 2

    def history_append(self):
        return self.borehole_fold()

    def limit_breach_alert_stream(self):
        out = []
        for r in self.clean:
            k = r[4:11]
            for lim in self.limits:
                s = _side(lim, k[5]) if _applies(lim, k) else None
                if s:
                    out.append((r[0], r[1], r[2], lim["limit_id"], k[0], k[1], k[5], k[6], lim["level"], s))
        return out, 4

    def reading_stream_job(self):
        return self.borehole_fold()

    # Real-time index and landing -------------------------------------------------

    def realtime_index_job(self):
        five = ["water_standpipe", "piezometer", "settlement_marker", "extensometer", "strain_gauge"]
        out = []
        for r in self.table("instrument_messages"):
            if r["topic"] not in five:
                continue
            doc = None
            if r["value"] is not None:
                try:
                    doc = json.loads(bytes(r["value"]).decode("utf-8"))
                except ValueError:
                    doc = None
            failed = not isinstance(doc, dict)

            def s(k):
                v = None if failed else doc.get(k)
                return v if isinstance(v, str) else None

            def n(k):
                v = None if failed else doc.get(k)
                return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None

            def i(k):
                v = None if failed else doc.get(k)
                return v if isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63 else None
            day = r["timestamp"].date()
            prefix = r["topic"].replace("_", "-")
            out.append((r["topic"], r["partition"], r["offset"], s("boreholeNumber"), s("instrument"),
                        n("surfaceLevel"), i("northing"), i("easting"), n("reading"), s("ts"), failed, prefix, day,
                        f"{prefix}-logs-{day.strftime('%Y.%m.%d')}"))
        return out, 3

    def realtime_dashboard_stream(self):
        sent = {(r["topic"], r["partition"], r["offset"]): r["timestamp"] for r in self.table("instrument_messages")}
        groups = collections.defaultdict(list)
        for e in self.realtime_index_job()[0]:
            if e[3] is not None and e[8] is not None:
                breach = any(_applies(x, (e[3], e[4])) and _side(x, e[8]) for x in self.limits)
                groups[e[13], e[3]].append((sent[e[:3]], e[1], e[2], e[8], breach))
        return [(*k, len(v), min(x[3] for x in v), max(x[3] for x in v), max(v)[3], sum(x[4] for x in v))
                for k, v in groups.items()], 2

    def log_replay_job(self):
        rows = self.borehole_fold()[0]
        return [(run, *r) for run in (1, 2) for r in rows], 2

    def daily_index_counts(self):
        c = collections.defaultdict(lambda: [0, 0, set()])
        for e in self.realtime_index_job()[0]:
            a = c[(e[13], e[11], e[12])]
            a[0] += 1
            a[1] += e[10]
            if e[3] is not None:
                a[2].add(e[3])
        return [(*k, v[0], v[1], len(v[2])) for k, v in c.items()], 1

    @cached_property
    def lines(self):
        out = []
        for f in self.table("landed_files"):
            for no, line in enumerate(f["content"].split("\n"), 1):
                if line.endswith("\r"):
                    line = line[:-1]
                if no == 1 and line.startswith("\ufeff"):
                    line = line[1:]
                if line.strip() == "":
                    continue
                out.append((f["path"], no, f["feed"], f["modified"], line, B.parse(line.encode("utf-8"))[0] is None))
        return out

    def landed_envelopes(self):
        return self.lines, 2

    def landing_inventory(self):
        feeds = {r["feed"] for r in self.table("feed_endpoints")}
        inv = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
        for f in self.table("landed_files"):
            a = inv[f["feed"]]
            a[0] += 1
            a[1] += f["content"] == ""
            a[2] += f["size"]
        for line in self.lines:
            a = inv[line[2]]
            a[3] += 1
            a[4] += line[5]
        return [(k, *v, k not in feeds) for k, v in inv.items()], 1

    def cloud_feed_job(self):
        answers = {(r["poll"], r["url"]): r for r in self.table("feed_responses")}
        feeds = sorted((e["feed"], e["url"]) for e in self.table("feed_endpoints") if e["enabled"])
        out, waiting = [], collections.defaultdict(list)
        for poll in sorted({p for p, _ in answers}):
            complete = True
            for feed, url in feeds:
                seen, r = set(), None
                while url and url not in seen:
                    seen.add(url)
                    r = answers.get((poll, url))
                    _, doc = B.parse(r["body"].encode()) if r and r["status"] < 300 else (None, None)
                    for _, v in B.flatten(doc) if doc is not None else []:
                        if B.drop_reason(v) is None:
                            waiting[v[0]].append(tuple(v))
                    url = next_page(url, {"Link": r["link"]}) if r and r["link"] else None
                complete = complete and r is not None and r["status"] == 200
            if complete:
                out += [(poll, *B.fold(v)) for v in waiting.values()]
                waiting.clear()
        return out, 2

    def landing_batch_job(self):
        items = []
        for path, no, _, modified, text, ok in self.lines:
            if not ok:
                continue
            _, doc = B.parse(text.encode("utf-8"))
            for pos, v in B.flatten(doc):
                if B.drop_reason(v) is None:
                    items.append(((modified, path, no, pos), tuple(v)))
        items.sort(key=lambda x: x[0])
        g = collections.defaultdict(list)
        for _, v in items:
            g[v[0]].append(v)
        return [B.fold(v) for v in g.values()], 1


def _window_row(key, v):
    n = len(v)
    bh, inst, start = key
    return (bh, inst, start, start + timedelta(seconds=10), n,
            *[sum(x[0][i] for x in v) / n for i in (2, 3, 4, 5)], min(x[1] for x in v), max(x[1] for x in v))


def _applies(lim, k):
    return lim["instrument"] == k[1] and (lim["boreholenumber"] is None or lim["boreholenumber"] == k[0])


def _side(lim, r):
    if lim["lower_limit"] is not None and r < lim["lower_limit"]:
        return "low"
    if lim["upper_limit"] is not None and r > lim["upper_limit"]:
        return "high"
    return None
