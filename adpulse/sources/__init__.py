"""Readers for the stored tables and the plain-text inputs."""
