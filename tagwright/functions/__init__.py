"""Column -> Column building blocks; all are JVM-side expressions except the
HTML entity decoder, which is one Arrow-batched Python helper."""
