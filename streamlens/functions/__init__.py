"""Column expressions shared by the jobs; all run inside whole-stage codegen
or as built-in JVM expressions, never as Python UDFs."""
