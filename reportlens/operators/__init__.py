"""DataFrame -> DataFrame operators for cleaning, profiling and analysing report tables."""
