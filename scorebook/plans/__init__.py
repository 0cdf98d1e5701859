"""Runnable jobs: each function takes a session and the folder holding the
stored tables, and returns the job's result as a DataFrame.

Jobs whose result is a maintained table write it under the session's output
folder (see ``scorebook.session``) and return the written table.
"""
