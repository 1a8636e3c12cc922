"""Column expressions that parse raw text. All of them run inside the JVM."""
