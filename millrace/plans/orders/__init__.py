"""Jobs for order payment tracking and payment-receipt reconciliation."""
