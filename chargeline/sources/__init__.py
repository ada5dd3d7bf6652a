"""Readers for the landing data and writers for the layered datasets."""
