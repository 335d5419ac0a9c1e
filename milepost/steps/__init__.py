"""Individual job steps that run in isolation, for tracing a row or value through the pipeline."""
