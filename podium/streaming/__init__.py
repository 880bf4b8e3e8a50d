"""Structured Streaming runners: snapshot emission, fan-out to several sinks, draining."""
