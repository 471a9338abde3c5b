"""Column expressions. All of them run inside the JVM and never fail on dirty input."""
