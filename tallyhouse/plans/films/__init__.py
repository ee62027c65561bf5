"""Jobs that process actors and their film credits."""
