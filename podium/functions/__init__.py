"""Column expressions: text normalisation, measure parsing, message codecs, CSV records."""
