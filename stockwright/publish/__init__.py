"""Stock views and functions published as catalog objects for SQL users."""
