"""Jobs: the batch lake, the streaming statistics, and one function per registered query."""
