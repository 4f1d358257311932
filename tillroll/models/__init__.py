"""Statistical estimates and trained models for outlets and their shopper mix."""
