"""Models trained on network traffic and logs."""
