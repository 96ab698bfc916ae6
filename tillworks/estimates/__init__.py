"""Approximate reports computed from compact, mergeable sketches instead of exact counts."""
