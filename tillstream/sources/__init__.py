"""Readers for topics, CSV exports, folder trees and dataset snapshots."""
