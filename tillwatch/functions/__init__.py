"""Column functions. Like Spark's built-ins, they accept a Column or its name. None depends on the session time zone."""
