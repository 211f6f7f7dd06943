"""Streams that publish captured poll responses and MQTT messages to topics as JSON."""
