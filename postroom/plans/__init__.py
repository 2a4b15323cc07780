"""Restartable batch jobs that update stored tables and publish reports."""
