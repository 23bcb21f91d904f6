"""Webhook deliveries as Structured Streaming: read, verify, route, unwrap, deduplicate and apply."""
