"""Ready-made queries: every job and report as a function of a session and a folder of input tables.

They fix the usual parameters. Those that write do so in a new scratch folder and return what they
wrote; to keep the output in a place of your own, use the command line or ``erario.plans``.
"""

RUNNING_YEAR = 2025
LAST_CLOSED_YEAR = 2024
