"""Structured Streaming jobs: OTP attempt statuses and request scoring."""
