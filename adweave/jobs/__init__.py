"""Entry points: functions of a session and paths that read, compute and publish.

``python -m adweave`` offers each as a command with the same arguments. A job returns its result,
where it has one worth looking at.
"""
