"""Runnable jobs: a session and a table folder in, a result DataFrame out."""
