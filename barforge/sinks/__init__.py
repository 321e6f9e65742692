"""Publishing feature tables all or nothing."""
