"""Column expressions that parse and normalize loosely typed API values. All run inside the JVM."""
