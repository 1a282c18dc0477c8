"""Column expressions used by the jobs. All of them run inside the JVM."""
