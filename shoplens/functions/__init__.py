"""Column expressions and in-task numeric kernels shared by the operators."""
