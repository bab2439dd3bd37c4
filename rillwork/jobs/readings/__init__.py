"""Jobs for integer meter readings: count windows, keyed state and feedback loops."""
