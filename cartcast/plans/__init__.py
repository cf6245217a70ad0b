"""End-to-end plans over a folder of shop tables: reports, feature tables,
model evaluations and restartable forecasting jobs."""
