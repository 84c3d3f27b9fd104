"""Stage jobs and one job function per named query."""
