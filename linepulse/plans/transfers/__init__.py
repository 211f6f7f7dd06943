"""Transfer quality between trains and buses at shared stations."""
