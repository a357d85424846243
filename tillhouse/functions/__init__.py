"""Shared column expressions for business definitions. All of them run natively in the JVM."""
