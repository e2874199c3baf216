"""Statistical models fitted to the rate history and the audit log."""
