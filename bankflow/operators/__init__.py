"""Lazy DataFrame operators of the allocation and transaction studies."""
