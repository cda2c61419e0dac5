"""Named jobs: each takes a session and the folder of input tables (plus options) and
returns a DataFrame. Jobs that write (posting files, tables) write under the session's
checkpoint folder or a path given as an argument, and return what they wrote, read back.
"""
