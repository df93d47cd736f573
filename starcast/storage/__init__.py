"""Atomic storage on a shared file system, so interrupted jobs never expose partial results."""
