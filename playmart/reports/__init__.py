"""Play, audience and session reports."""
