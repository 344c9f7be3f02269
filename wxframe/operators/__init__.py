"""DataFrame -> DataFrame operators: current rows, metrics, rankings,
forecasts, reports, history and data checks."""
