"""Web analytics jobs for page hits, users, devices and hosts."""
