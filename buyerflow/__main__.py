from buyerflow.cli import main

main()
