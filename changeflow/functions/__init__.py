"""Column expressions shared by batch and streaming jobs. All of them run in the JVM."""
