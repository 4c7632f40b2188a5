"""Sales dashboard datasets: KPIs, trends, drill-downs and extracts."""
