"""Runnable jobs: each takes a session and the folder of listing tables and returns a DataFrame."""
