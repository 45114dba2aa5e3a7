"""Acquisition and onboarding reports."""
