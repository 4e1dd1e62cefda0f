"""Jobs that run the plans, publish their outputs and report what they wrote."""
