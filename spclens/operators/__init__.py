"""DataFrame operators: measurement joins, route folding, panels, charts, statistics, audits."""
