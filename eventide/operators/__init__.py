"""DataFrame operators: windows, rankings, watermarks and timers, reconciliation, sampling."""
