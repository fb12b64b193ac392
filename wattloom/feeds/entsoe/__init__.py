"""XML market documents from the ENTSO-E Transparency Platform: generation, demand, prices, exchanges and plants."""
