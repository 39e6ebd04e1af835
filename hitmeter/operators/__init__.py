"""DataFrame -> DataFrame building blocks of the metering jobs."""
