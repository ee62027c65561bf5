"""Jobs that process basketball league games, box scores and players."""
