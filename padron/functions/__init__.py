"""Column expressions for parsing manually entered cells. All of them run inside the JVM."""
