"""Per-encounter time series: vital signs, infusions, transfusions and order chains."""
