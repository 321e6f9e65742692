"""DataFrame -> DataFrame operators: windows, indicators, macro series, reports."""
