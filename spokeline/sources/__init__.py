"""Loaders: file listings, the trip CSV dialect, JSON weather files, CSV uploads and DOCX documents."""
