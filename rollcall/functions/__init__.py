"""Column expressions shared by all plans. They use only built-in Spark functions, so they run in the JVM."""
