"""Tables that persist job state between runs."""
