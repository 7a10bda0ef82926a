"""DataFrame -> DataFrame building blocks of the readings jobs."""
