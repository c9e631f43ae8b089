"""Runnable jobs: each takes a session and a folder of source tables plus parameters."""
