"""Reading keyed logs, strict decoding, quarantine and published topics."""
