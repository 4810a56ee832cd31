"""Growth and shares by fuel over the full history, per market and worldwide."""
