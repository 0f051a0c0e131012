"""Readers and writers for whorl's input and output tables."""
