"""Readers and writers for landing files, warehouse tables and exports."""
