"""Column builders: JVM-side expressions used by every job."""
