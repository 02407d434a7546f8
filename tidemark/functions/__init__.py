"""Column expressions: text clean-up, time handling and wire codecs."""
