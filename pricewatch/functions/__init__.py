"""Column expressions. All run in the JVM, except for the element traversal in ``markup``."""
