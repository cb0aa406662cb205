"""End-to-end jobs: the refresh, the forecast, their replay, and the named query catalogue."""
